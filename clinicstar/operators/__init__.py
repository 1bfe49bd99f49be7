"""Domain-independent DataFrame operators.

All operators assume that keys may be heavily skewed. Those that detect hot keys scan a large
input more than once, so pass them a materialised table, a projection of one, or the result
of ``sizing.stage_for_skew_detection``.
"""
