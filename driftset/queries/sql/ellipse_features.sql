SELECT * FROM particle_ellipses
