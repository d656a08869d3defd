"""Analyses of the filters, gauge, companies and outlets over the full history."""
