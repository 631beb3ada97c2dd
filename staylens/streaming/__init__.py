"""Streaming jobs that incrementally maintain tables as updates arrive.

Each job stores its outputs and checkpoint in one folder. By default it processes all available data
and stops, to be restarted by a scheduler; with a trigger ``interval`` it keeps running. No job uses a
watermark, because updates can arrive weeks late and must still be processed.
"""
