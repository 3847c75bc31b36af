"""Small jobs that each apply a single operator or feature block. They also serve as usage examples."""
