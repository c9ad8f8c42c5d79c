"""Persistent tables updated incrementally by Structured Streaming.

Rows may arrive arbitrarily late, so a watermark could never safely evict state. State is therefore
stored in the target table, where it uses no executor memory, and each micro-batch is applied as an
order-independent upsert.
"""
