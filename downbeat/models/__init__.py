"""Statistical models of download behaviour, fitted and applied on Spark."""
