"""Metric tables displayed on boards.

Orders are always pre-aggregated before any join or window by customer. This leaves at most one
row per customer per day regardless of order volume, so corporate accounts and bursts of
replayed orders do not cause task skew.
"""
