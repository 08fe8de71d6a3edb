"""Writers of the text reports."""
