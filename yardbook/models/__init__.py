"""Prediction and recommendation models fitted to the data. Each takes and returns DataFrames."""
