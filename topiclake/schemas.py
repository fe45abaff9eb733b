"""Record envelope and payload schemas."""

from pyspark.sql import types as T

# Columns and types of a stored record, as Spark's Kafka source names them.
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]
ENVELOPE_DDL = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"

# JSON payload members per topic: name -> JSON type expected.
FOOD_ORDER = {"order_id": "string", "user": "string", "item": "string", "quantity": "integer"}
SHOP_ORDER = {"productId": "string", "userId": "string", "quantity": "integer"}
ORDER = {"order_id": "string", "user": "string", "item": "string",
         "productId": "string", "userId": "string", "quantity": "integer"}
POST = {"author": "string", "content": "string", "created_at": "string"}
CHAT = {"message": "string", "user": "string"}

# Payload schemas of the JSON topics, checked by the error policy.
TOPIC_SCHEMAS = {"orders": ORDER, "my_test_topic": POST, "chat-room": CHAT}

COMMIT_DDL = ("group_id string, topic string, partition int, next_offset bigint, "
              "committed_at timestamp, member_id string")
