"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents in a shuffled order, run through up to ``max_epochs``
times. A document's virtual finish time is the number of words that its queue has sent with it,
divided by the source's target. Sorting all queues together by that time interleaves them so that
every prefix of the stream holds the sources in proportion; the stream ends at the budget.

Documents are never cut. A source therefore falls short of its target by less than one of its
documents, and the words that this leaves over go to all sources in proportion. A null source is a
source like any other. Documents without words and sources without a positive weight are not
taken. Each copy of a repeated row has its own place in the queue. Ties in finish time are broken by
the shuffle, so a seed gives the same mix under any partitioning. No documents give an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from casemill.llm.documents import (
    KEY_COLUMNS,
    materialize_with_broadcast_hint,
    key_join_condition,
    key_columns,
)
from casemill.llm.expressions import words
from casemill.llm.prefix_sums import add_running_totals
from casemill.operators.groups import join_broadcast_or_salted, join_salted
from casemill.storage import materialize

# The copies of one row are numbered in runs of this many, which go to different tasks.
COPIES_PER_RUN = 1 << 14


def assign_round_robin_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Deal out ``cycle`` again and again to the sources in code-point order, null last."""
    sources = docs.select(isnull("source").alias("is_null"), "source").distinct()
    ranked = add_running_totals(sources, ["is_null", "source"], {"rank": lit(1)})
    turn = ((col("rank") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", get(lit(list(map(float, cycle))), turn).alias("weight")
    )


@dataclass(frozen=True)
class Mixture:
    """A mix of ``budget`` words, by default as many as the documents hold.

    ``weights`` has a ``source`` and its ``weight``; of several, the largest counts. No target
    exceeds ``max_epochs`` times its source's size, and the excess goes to the others by weight.
    """

    weights: DataFrame
    budget: int | None = None
    max_epochs: int = 3
    seed: int = 0

    def usage(self, docs: DataFrame) -> DataFrame:
        """What the mix takes of each row of ``docs``.

        The columns are ``doc_id``, ``size`` in words, its source's ``source_size`` and
        ``target``, the words ``taken``, ``source`` and the number of ``copies`` taken.
        """
        copies = F.size("places").cast("long")
        return self._plan(_measure_documents(docs)).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (copies * col("size")).alias("taken"),
            "queue.source",
            copies.alias("copies"),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """The mix itself: each row of ``docs`` once per copy taken.

        ``mix_position`` counts from 1 and is the order in which to read the stream; ``mix_epoch``
        counts a row's copies from 0. Both replace any columns of those names. Of rows that agree
        in id, text and source, one supplies the other columns for all.
        """
        docs = docs.drop("mix_position", "mix_epoch")
        measured = _measure_documents(docs)
        is_repeated = col("rows") > 1
        plan = self._plan(measured).where(F.size("places") > 0)

        def joined(named: DataFrame) -> DataFrame:
            same_source = docs["source"].eqNullSafe(named["queue"]["source"])
            return docs.join(named, key_join_condition(docs, named) & same_source)

        single = materialize_with_broadcast_hint(
            plan.where(~is_repeated).select(*KEY_COLUMNS, "queue", "places"), "mix"
        )
        mix = joined(single).select(docs["*"], inline(single["places"]))
        if measured.where(is_repeated).isEmpty():
            return mix

        name = struct(*KEY_COLUMNS, "queue").alias("name")
        repeated = materialize_with_broadcast_hint(
            measured.where(is_repeated).select(*KEY_COLUMNS, "queue", name), "repeated"
        )
        rows = joined(repeated).select(repeated["name"], struct(docs["*"]).alias("row"))
        places = plan.where(is_repeated).select(name, "copy", "places")
        run = floor(col("copy") / COPIES_PER_RUN)
        copies = join_salted(places, rows.dropDuplicates(["name"]), "name", run)
        return mix.union(copies.select("row.*", inline("places")))

    def _plan(self, measured: DataFrame) -> DataFrame:
        """Each row of the documents with its number as a ``copy`` and its ``places`` in the mix."""
        targets, queues, budget = self._targets(measured)

        shuffle = ["draw", *KEY_COLUMNS, "copy"]
        draw = xxhash64(lit(self.seed), *KEY_COLUMNS, "copy")
        entries = _explode_copies(measured).withColumn("draw", draw)
        queued = add_running_totals(
            entries, shuffle, {"queued": col("size")}, within=["queue"]
        )
        sent = col("mix_epoch") * col("source_size") + col("queued")
        is_wanted = (col("target") > 0) & (col("size") > 0)
        timed = (
            join_broadcast_or_salted(queued, targets, queues, "queue", "draw")
            .withColumn("mix_epoch", explode(lit(list(range(self.max_epochs)))))
            .withColumn("finish", try_divide(sent, col("target")))
        )

        counts = is_wanted.cast("long")
        totals = {"spent": counts * col("size"), "mix_position": counts}
        stream = add_running_totals(
            timed, ["finish", *shuffle, "queue", "mix_epoch"], totals
        )
        is_taken = is_wanted & (col("spent") <= budget)
        place = when(is_taken, struct("mix_position", "mix_epoch"))
        document = [*measured.columns, "copy", "source_size", "target"]
        return stream.groupBy(*document).agg(collect_list(place).alias("places"))

    def _targets(self, measured: DataFrame) -> tuple[DataFrame, int, int]:
        """Each queue's ``source_size`` and ``target``, the number of queues, and the budget."""
        weights = self.weights.groupBy(struct("source").alias("queue")).agg(
            F.max("weight").cast("double").alias("weight")
        )
        sizes = measured.groupBy("queue").agg(expr("sum(size * rows) AS source_size"))
        sources = sizes.join(weights, "queue", "left")
        sources = sources.withColumn("weight", greatest("weight", lit(0.0)))
        sources = materialize(sources, "sources")
        queues, all_words = sources.agg(
            count("*"), zeroifnull(F.sum("source_size"))
        ).first()
        budget = all_words if self.budget is None else self.budget

        # Raise the words per unit of weight until the sources with room absorb the whole rest.
        weight = col("weight")
        most = self.max_epochs * col("source_size")
        level = 0.0
        while True:
            is_full = most <= level * weight
            rest = budget - zeroifnull(F.sum(when(is_full, most)))
            raised = sources.agg(
                try_divide(rest, F.sum(when(~is_full, weight)))
            ).first()[0]
            if raised is None or raised <= level:
                break
            level = raised
        target = least(most.cast("double"), level * weight).alias("target")
        return sources.select("queue", "source_size", target), queues, budget


def _measure_documents(docs: DataFrame) -> DataFrame:
    """Each distinct document's key, ``queue``, ``size`` in words and number of ``rows``."""
    size = F.size(words("text")).cast("long").alias("size")
    # Wrapped in a struct, the null source joins like any other.
    measured = docs.select(*key_columns(), struct("source").alias("queue"), size)
    return materialize(
        measured.groupBy(*measured.columns).agg(count("*").alias("rows")), "sizes"
    )


def _explode_copies(measured: DataFrame) -> DataFrame:
    """Each document once per row, with a ``copy`` number that is null if it has only one."""
    rows, first = col("rows"), col("first")
    firsts = explode(sequence(lit(1), rows, lit(COPIES_PER_RUN)))
    runs = measured.where(rows > 1).withColumn("first", firsts)
    # A stated number keeps Spark from merging these few short rows into one task again.
    tasks = int(measured.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copy = explode(sequence(first, least(first + COPIES_PER_RUN - 1, rows))).alias(
        "copy"
    )
    copies = runs.repartition(tasks, *KEY_COLUMNS, first).select(
        *measured.columns, copy
    )
    return measured.where(rows == 1).unionByName(copies, allowMissingColumns=True)
