-- include: file_bodies
