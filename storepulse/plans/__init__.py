"""Jobs that write tables: warehouse loads, mart builds and publishing."""
