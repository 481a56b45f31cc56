"""DataFrame operators: plain functions if they are stateless, ``pyspark.ml`` estimators if fitted."""
