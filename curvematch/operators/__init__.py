"""DataFrame operators for runs: wide-format series and candidate tables, and the points labelled against them."""
