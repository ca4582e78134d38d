"""Flight feature engineering and model training. Scoring uses native Spark column expressions."""
