"""Column expressions shared by the jobs: JSON access, time text and math."""
