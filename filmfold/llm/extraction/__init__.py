"""Main content extraction from web pages using a recurrent text block classifier."""
