"""Reading and writing: named tables, landed archives, the lake and the warehouse."""
