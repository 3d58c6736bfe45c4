"""Readers and writers: header files, CSV folders, typed tables and restartable outputs."""
