"""Helpers for building column expressions.

The helpers take and return Spark SQL strings, so each expression is sent to the JVM in a single call. The
Column API makes several Py4J round trips per operator, which adds up to seconds for the nested FHIR rules.
"""
