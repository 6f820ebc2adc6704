"""Reading the received tables and building the audit corpus from them."""
