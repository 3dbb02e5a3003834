"""Models trained on historical flights and sales.

Prediction jobs train on flights scheduled before a ``cutoff`` date and are evaluated on the rest.
Each writes the ``predictions`` and ``quality`` tables under ``target``, logs its evaluation metrics
and returns the predictions.
"""
