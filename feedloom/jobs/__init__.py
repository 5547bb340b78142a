"""Pipeline stages that modify a lake. Each can be interrupted at any point and safely rerun."""
