"""Names and types shared by every job."""

from pyspark.sql import types as T

# The six labels of a comment, in their canonical column order.
LABELS = ("toxic", "severe_toxic", "obscene", "threat", "insult", "identity_hate")

ID = "id"
TEXT = "comment_text"

LABELLED_SCHEMA = T.StructType(
    [T.StructField(ID, T.StringType()), T.StructField(TEXT, T.StringType())]
    + [T.StructField(label, T.IntegerType()) for label in LABELS]
)

UNLABELLED_SCHEMA = T.StructType(
    [T.StructField(ID, T.StringType()), T.StructField(TEXT, T.StringType())]
)

PREDICTION_SCHEMA = T.StructType(
    [T.StructField(ID, T.StringType())]
    + [T.StructField(label, T.DoubleType()) for label in LABELS]
)
