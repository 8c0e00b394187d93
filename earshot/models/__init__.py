"""Models trained on play events.

Predictive models take a cutoff date and train only on plays before it, so they can be evaluated
on later plays. Models that grow with the catalog are kept as distributed DataFrames.
"""
