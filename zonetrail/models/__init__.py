"""Models trained on the event log.

Predictive models take a ``cutoff`` date and train only on earlier data. They return the actual
outcomes alongside their predictions for evaluation.
"""
