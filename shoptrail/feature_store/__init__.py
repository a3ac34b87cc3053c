"""Feature views, their online tables and point-in-time retrieval."""
