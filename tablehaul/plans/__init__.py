"""Job files and the jobs they define: exports, imports and migrations that combine both."""
