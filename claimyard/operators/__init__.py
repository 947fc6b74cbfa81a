"""DataFrame operators, one module per domain. They never publish output or read the system clock."""
