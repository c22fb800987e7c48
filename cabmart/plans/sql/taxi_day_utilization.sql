SELECT * FROM tdu
