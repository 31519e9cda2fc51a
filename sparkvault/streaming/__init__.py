"""Structured Streaming loads and reports fed by staged tables read as streams."""
