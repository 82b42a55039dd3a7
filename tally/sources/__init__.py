"""Inputs and outputs: tables, text folders, message records, JSON records,
catalog tables and JDBC databases."""
