"""Reading and writing the stored tables and the topic."""
