SELECT * FROM particle_sizes
