"""Storage, distributed inference and training for LSTM taggers and next-word models.

All model operators take *examples*: rows with ``tokens`` and, where ground truth is available,
aligned ``labels``. A tagger's labels are tags and a language model's are the next words, so both
model types share one set of operators.
"""
