"""Readers and writers: tables, stored responses, the landing area, bronze and gold."""
