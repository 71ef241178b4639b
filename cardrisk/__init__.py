"""cardrisk: card-transaction risk scoring on Spark, in batch and as a stream.

Flatten bank tables into transaction records, read and write delimited files and
protobuf message logs, flag blacklisted cards and districts, assign accounts to
repeatable experiment groups, impute and reshape columns, fit and apply features,
score with registered logistic models, and evaluate scores against delayed labels.
"""

__version__ = "0.1.0"
