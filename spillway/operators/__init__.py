"""Detector operators: DataFrame in, DataFrame out, no rows on the driver."""
