"""Column expressions shared by the jobs: mark codec, reply bodies, ids."""
