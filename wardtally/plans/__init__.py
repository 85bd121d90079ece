"""Building blocks and reports, each a function of source tables returning a lazy DataFrame."""
