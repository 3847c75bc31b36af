"""Scalar expressions and aggregate definitions, built as Spark SQL strings so that no SparkSession is required."""
