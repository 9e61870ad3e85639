"""Readers, the relational-database extract and the dated report store."""
