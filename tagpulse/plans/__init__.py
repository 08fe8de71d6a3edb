"""End-to-end reports and analyses composed from sources and operators."""
