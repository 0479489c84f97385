from tallyleaf.cli import main

main()
