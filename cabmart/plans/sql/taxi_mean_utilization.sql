SELECT * FROM tmu
