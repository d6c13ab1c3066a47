"""The candidate models. All are trained by Spark jobs and score DataFrames."""
