"""Language model inference from Spark, usage accounting and model routing."""
