"""Structured Streaming jobs that keep stored tables up to date.

Shop data can arrive weeks late and must still be counted, so no job lets a watermark drop rows. Instead, state is
bounded by the calendar, evicted when a day closes or an order finishes, or limited to one small entry per key in RocksDB
or a stored table. Each micro-batch is published as a release numbered by its batch id, which makes replays idempotent.

Spark cannot split a skewed join key in a streaming plan, so only orders, whose ids are unique, are joined there.
Lines, payments and returns are joined per micro-batch, where adaptive query execution applies.
"""
