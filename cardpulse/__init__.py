"""cardpulse: card-payment fraud monitoring on Spark.

The library turns raw transaction and merchant-catalogue topics (record
envelopes: topic, partition, offset, key, value, record_ts) into validated
tables, dead letters and four families of fraud alerts, in batch and as
Structured Streaming jobs. Every job is a DataFrame transformation so that
Catalyst plans it and the work is spread over the cluster.
"""

from cardpulse.config import Rules

__all__ = ["Rules"]
