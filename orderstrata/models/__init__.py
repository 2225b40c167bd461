"""Models built on the silver layer. Most have a ``train`` that saves the model to a new folder, and
a ``score`` that applies the saved model, so training and scoring can run on different days.
"""
