"""Analytical operators: functions of a ``StoreTables`` bundle (and parameters) returning a DataFrame."""
