"""DataFrame -> DataFrame operators for payment cleaning, features and scoring."""
