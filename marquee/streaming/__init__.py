"""Streaming jobs that incrementally update tables as files arrive.

Responses and requests can be duplicated or arrive days late, and none may be dropped, so no job
uses a watermark. Each job produces the same final table regardless of batch boundaries, arrival
order or restarts.
"""
