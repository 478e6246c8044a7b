"""Batch jobs that maintain a lake. Each can be interrupted at any point and safely rerun."""
