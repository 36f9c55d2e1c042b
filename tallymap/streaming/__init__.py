"""Structured Streaming jobs that incrementally update tables as files land.

Counties report up to 400 days late and every vote must be counted, so no job uses a watermark that drops rows.
All jobs resume from their checkpoints without losing or duplicating data.
"""
