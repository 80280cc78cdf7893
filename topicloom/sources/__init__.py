"""Readers and writers for review exports, parameter files, statistics, topics and models."""
