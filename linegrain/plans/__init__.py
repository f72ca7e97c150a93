"""Registered queries, end-to-end jobs and report builders."""
