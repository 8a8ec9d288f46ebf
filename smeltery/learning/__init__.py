"""Machine learning models for the shop's tables. Feature engineering, training and scoring all run on Spark."""
