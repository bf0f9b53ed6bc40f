"""Declared schemas of the warehouse tables and required columns of the retweet tables."""

from pyspark.sql import types as T

# A product slot in a warehouse.
POSITIONS = T.StructType([
    T.StructField("positionId", T.LongType(), True),
    T.StructField("warehouse", T.StringType(), True),
    T.StructField("product", T.StringType(), True),
    T.StructField("eventTime", T.LongType(), True),
])

# A stock reading: a level at a time, never a change.
AMOUNTS = T.StructType([
    T.StructField("positionId", T.LongType(), True),
    T.StructField("amount", T.DecimalType(10, 2), True),
    T.StructField("eventTime", T.LongType(), True),
])

USERS = T.StructType([
    T.StructField("USER_ID", T.LongType(), True),
    T.StructField("FIRST_NAME", T.StringType(), True),
    T.StructField("LAST_NAME", T.StringType(), True),
])

MESSAGES = T.StructType([
    T.StructField("MESSAGE_ID", T.LongType(), True),
    T.StructField("TEXT", T.StringType(), True),
])

MESSAGE_USERS = T.StructType([
    T.StructField("USER_ID", T.LongType(), True),
    T.StructField("MESSAGE_ID", T.LongType(), True),
])

RETWEETS = T.StructType([
    T.StructField("USER_ID", T.LongType(), True),
    T.StructField("SUBSCRIBER_ID", T.LongType(), True),
    T.StructField("MESSAGE_ID", T.LongType(), True),
])

# Readings of automatic counters, with the time at which each came in.
READING_ARRIVALS = T.StructType([*AMOUNTS.fields, T.StructField("arrivalTime", T.LongType(), True)])

# Raw lines of CSV export files.
CSV_LINES = T.StructType([
    T.StructField("file", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
])

TABLES = {
    "positions": POSITIONS,
    "amounts": AMOUNTS,
    "users": USERS,
    "messages": MESSAGES,
    "message_users": MESSAGE_USERS,
    "retweets": RETWEETS,
    "csv_lines": CSV_LINES,
    "reading_arrivals": READING_ARRIVALS,
}

AMOUNT_TYPE = T.DecimalType(10, 2)
# An average of decimal(10,2) values rounded to cents always fits eleven digits.
AVERAGE_TYPE = T.DecimalType(11, 2)
# Sum of many decimal(10,2) amounts, as Spark types the sum.
TOTAL_TYPE = T.DecimalType(20, 2)
