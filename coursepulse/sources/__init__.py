"""Batch and streaming sources: stored tables, landed files, sockets and topics."""
