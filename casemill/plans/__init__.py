"""Case register jobs, audits and analyses, implemented as DataFrame transformations."""
