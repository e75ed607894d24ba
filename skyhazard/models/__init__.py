"""Machine learning models: feature engineering, training and scoring with Spark ML."""
