"""Hand-written synthetic pages modeled on real sites, held out from decision tree training.

Each page is a template in which « and » delimit each block of the expected article text.
"""

import re

RIVER_PARAGRAPH = (
    "The river rose again overnight and closed the old bridge, so the school bus had to take the "
    "long road over the hill. By noon the water had reached the bakery, whose owner carried sacks "
    "of flour upstairs with the help of two neighbours and a passing postman."
)
COUNCIL_PARAGRAPH = (
    "The council says that a higher wall would cost more than the town collects in a year, and "
    "that the meadows upstream should be allowed to flood instead."
)
FARMERS_PARAGRAPH = (
    "Farmers disagree. They point out that the meadows were drained at public expense a generation "
    "ago, that their leases say nothing of floods, and that nobody has yet offered to pay for the "
    "hay. A meeting last week ended without a vote, after the lights in the hall went out."
)
MENU_HTML = "".join(
    f'<li><a href="/{name}">{name}</a></li>' for name in ("Home", "News", "About us")
)
ARTICLE_HTML = f"<h1>«Flood closes the bridge»</h1><p>«{RIVER_PARAGRAPH}»</p><p>«{FARMERS_PARAGRAPH}»</p>"

TEMPLATES = {
    "layout named after its sidebar": f"""<div class="content-sidebar-wrap">
        <article>{ARTICLE_HTML}</article></div>""",
    "layout with a real sidebar": f"""<div class="content-sidebar-wrap"><article>{ARTICLE_HTML}</article>
        <div class="sidebar"><h3>About me</h3><p>{COUNCIL_PARAGRAPH}</p></div></div>""",
    "article named after its state": f'<article class="post comments-open">{ARTICLE_HTML}</article>',
    "page inside a form": f'<form><div class="content">{ARTICLE_HTML}</div></form>',
    "portal inside a form": f"""<form id="pageForm"><div id="topNav"><ul>{MENU_HTML}</ul></div>
        <div id="mainContent">{ARTICLE_HTML}<p>«More follows.»</p></div>
        <div id="pageFooter">All rights reserved by the town council.</div></form>""",
    "sections named after their topic": f"""<article>{ARTICLE_HTML}
        <section id="social-history"><h2>«Social history»</h2><p>«{COUNCIL_PARAGRAPH}»</p></section>
        <section id="related-work"><p>«{RIVER_PARAGRAPH}»</p><p>«{FARMERS_PARAGRAPH}»</p></section>
        <section id="related-posts"><h2>Related posts</h2><ul>{MENU_HTML}</ul></section></article>""",
    "blog with more comments than article": f"""<body class="single has-sidebar">
        <header class="site-header"><h1><a href="/">River notes</a></h1><p>Just a blog</p></header>
        <main><article class="post comments-open tag-menu"><header class="entry-header">
        <h1>«Wet feet»</h1></header><div class="entry-content"><p>«{COUNCIL_PARAGRAPH}»</p>
        <div class="share-buttons"><a href="/m">Mail</a> <a href="/p">Print</a></div></div>
        </article><div id="comments"><h2>Six thoughts</h2><ol class="comment-list">
        {f'<li><article class="comment-body"><b>Jo says</b><p>{RIVER_PARAGRAPH}</p></article></li>' * 6}
        </ol><form><p>Your address will not be published.</p></form></div></main>""",
    "plain story with comments as articles": f"""<div>{ARTICLE_HTML}</div><section class="comments">
        {f"<article><p>{FARMERS_PARAGRAPH}</p></article>" * 5}</section>""",
    "news brief under a long notice": f"""<div class="cookie-consent"><p>{RIVER_PARAGRAPH}</p><p>{FARMERS_PARAGRAPH}</p>
        </div><nav><ul>{MENU_HTML}</ul></nav><article><h1>«Bridge shut»</h1><p>«It reopens on Monday.»
        </p></article><footer>{COUNCIL_PARAGRAPH}</footer>""",
    "recipe": f"""<div class="page with-ads"><ul class="menu">{MENU_HTML}</ul><main>
        <h1>«Oat cookies»</h1><p>«{COUNCIL_PARAGRAPH}»</p>
        <div class="ad-unit">Buy our ovens today and save</div>
        <div id="cookie-ingredients"><h2>«Ingredients»</h2><p>«{RIVER_PARAGRAPH}»</p>
        <ul><li>«200 g oats»<li>«One egg»</ul></div><p>«{FARMERS_PARAGRAPH}»</p></main></div>""",
    "manual without a headline": f"""<div class="docs sidebar-visible"><nav><ul>{MENU_HTML}</ul></nav>
        <div role="main"><h2>«Sandbags»</h2><p>«{RIVER_PARAGRAPH}»</p><pre>«fill(bag, sand)»</pre>
        <p>«{COUNCIL_PARAGRAPH}»</p></div><div role="contentinfo">Built last night.</div></div>""",
    "boxes with top-level titles": f"""<aside><h1>About</h1><p>{RIVER_PARAGRAPH}</p><p>{FARMERS_PARAGRAPH}</p></aside>
        <article><h1>«Brief»</h1><p>«{COUNCIL_PARAGRAPH}»</p></article>
        <section id="comments"><h1>Comments</h1>{f"<article><p>{RIVER_PARAGRAPH}</p></article>" * 6}""",
    "encyclopedia": f"""<div id="content">{ARTICLE_HTML}<h2 id="Navigation">«Navigation»</h2>
        <p>«{COUNCIL_PARAGRAPH}»</p><section id="advertising"><h2>«Advertising»</h2><p>«{RIVER_PARAGRAPH}»</p></section>
        </div><div id="wiki-navigation"><ul>{MENU_HTML}</ul></div>""",
    "table layout": f"""<table><tr><td><ul>{MENU_HTML}</ul></td><td>{ARTICLE_HTML}</td></tr>
        <tr><td><a href="/top">Back to top</a></td></tr></table>""",
    "theme with its own prefix": f"""<div class="mag-topbar-nav"><ul>{MENU_HTML}</ul></div>
        <div class="mag-story">{ARTICLE_HTML}<p>«{COUNCIL_PARAGRAPH}»</p></div><div class="mag-sidebar">
        <h3>Editor's note</h3><p>{COUNCIL_PARAGRAPH}</p><h3>Archive</h3><ul>{MENU_HTML}</ul></div>
        <div class="mag-footer"><h4>Imprint</h4><p>{COUNCIL_PARAGRAPH}</p></div>""",
    "poll": f"""<main>{ARTICLE_HTML}<form class="poll"><h4>Should the wall be raised?</h4>
        <label><input type=radio> Yes</label><label><input type=radio> No</label></form>
        <p>«{COUNCIL_PARAGRAPH}»</p></main>""",
    "teaser cards": f"""<article>{ARTICLE_HTML}<div class="related-articles"><h3>Read next</h3>
        {f'<div><a href="/x">Dry summer ahead</a><p>{COUNCIL_PARAGRAPH}</p></div>' * 2}</div></article>""",
    "lead and caption": f"""<nav><ul>{MENU_HTML}</ul></nav><article><header>
        <h1>«Flood closes the bridge»</h1><p>«{COUNCIL_PARAGRAPH}»</p></header><figure><img src=a>
        <figcaption>«The bridge at noon»</figcaption></figure><p>«{RIVER_PARAGRAPH}»</p><p>«{FARMERS_PARAGRAPH}»</p>""",
    "only furniture": f"""<nav><ul>{MENU_HTML}</ul></nav><div class="ad">Buy our ovens today</div>
        <footer>{COUNCIL_PARAGRAPH}</footer>""",
}


def html_and_article(template: str) -> tuple[str, str]:
    return re.sub("[«»]", "", template), "\n\n".join(re.findall("«(.*?)»", template))
