"""tapewire: trading-telemetry analytics on Spark.

Reads a topic of Protocol Buffers messages (account snapshots, trades and
instrument position reports multiplexed on one topic), routes each message by
its key, decodes payloads into typed tables and computes windowed cash, P&L,
traded-value, market-value and position metrics, in batch or as Structured
Streaming views that stay correct when data arrives late.
"""

__version__ = "0.1.0"
