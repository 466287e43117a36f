"""Models that impute missing values which would block a write, and rank leads for follow-up.

Every model is a table of counts per *context*, a feature value such as "model RB170" or
"dealer D007". Training is therefore one aggregation and prediction a few joins, at any scale. A
row's own label can also be subtracted exactly, giving leave-one-out predictions that can be
evaluated without target leakage.
"""
