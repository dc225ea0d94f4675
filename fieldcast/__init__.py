"""fieldcast: distributed preparation, exploration, featurization and modelling of crop
variety-trial panels on Apache Spark.

A performance record is one genotype grown at one trial location in one year. It carries
fixed traits, one yield and a daily weather series over the growing season. The package
turns raw deliveries of those three inputs into current, validated tables, summarises and
explores them, builds scaled and lagged model inputs with repeatable splits, and trains and
scores a recurrent yield regressor, every step as a Spark job.
"""

__version__ = "0.1.0"
