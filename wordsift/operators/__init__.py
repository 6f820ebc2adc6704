"""DataFrame-to-DataFrame analyses over a corpus of string values."""
