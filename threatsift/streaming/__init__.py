"""Structured Streaming jobs.

No job sets a watermark, because articles can arrive weeks late and must still be counted. Alerts,
counts and dashboards are streaming aggregations, so a micro-batch only updates state for its own
keys. Jobs that store full rows merge each micro-batch into their tables instead. In both cases,
hot keys are pre-aggregated before the shuffle, and the final result is independent of arrival
order and micro-batch boundaries.
"""
