"""Models trained on the logs.

Predictive models take a ``cutoff`` in epoch seconds. They train on activity that began before it
and predict activity that began at or after it, so they can be evaluated against actual outcomes.
"""
